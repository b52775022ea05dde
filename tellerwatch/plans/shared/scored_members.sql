$sliding_windows,
-- Every member under every model; `scored` is the newest model's view.
by_model AS (
    SELECT *,
        if(scale_count = 0, 0, window_transactions_count / scale_count) AS x,
        if(scale_amount = 0, 0, window_total_amount / scale_amount) AS y,
        if(scale_failed = 0, 0, window_failed_transactions / scale_failed) AS z,
        sqrt((x - c0_count) ^ 2 + (y - c0_amount) ^ 2 + (z - c0_failed) ^ 2) AS distance_0,
        sqrt((x - c1_count) ^ 2 + (y - c1_amount) ^ 2 + (z - c1_failed) ^ 2) AS distance_1,
        (distance_1 < distance_0)::INTEGER AS prediction,
        prediction = (
            c1_count ^ 2 + c1_amount ^ 2 + c1_failed ^ 2 >= c0_count ^ 2 + c0_amount ^ 2 + c0_failed ^ 2
        )::INTEGER AS in_heavy_cluster
    FROM featured, saved_models
),
scored AS (SELECT * FROM by_model WHERE model_version = (SELECT max(model_version) FROM saved_models))
