SELECT * FROM txn_feed
QUALIFY coalesce(transaction_id, '') = '' OR row_number() OVER (PARTITION BY transaction_id ORDER BY feed_seq) = 1
