WITH tenths AS (
    SELECT row_id,
        printf('%.1f', round_even(COLUMNS('lat|long') * 10, 0)::HUGEINT / 10)
    FROM card_transactions
)
SELECT row_id, lat || '_' || long AS location_cluster,
    merch_lat || '_' || merch_long AS merch_location_cluster
FROM tenths
