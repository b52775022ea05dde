"""End-to-end runs of the topic's archive and scoring consumers."""
