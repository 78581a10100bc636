WITH counted AS (
    SELECT count(*) AS total_records,
        count(*) - (SELECT count(*) FROM card_transactions WHERE COLUMNS(*) IS NOT NULL)
            AS rows_with_nulls,
        count(*) - (SELECT count(*) FROM (
            SELECT DISTINCT * EXCLUDE (row_id) FROM card_transactions)) AS duplicate_records,
        count(trans_num) - count(DISTINCT trans_num) AS trans_num_duplicates,
        (SELECT count(cc_num) FROM (
            SELECT cc_num FROM card_transactions GROUP BY 1 HAVING count(*) > 100)) AS busy_cards,
        count(amt) + count(category) + count(state) + count(lat) + count(long) AS filled,
        count(*) FILTER (amt > 0 AND amt < 100000) + count(*) FILTER (abs(lat) <= 90)
            + count(*) FILTER (abs(long) <= 180) AS plausible
    FROM card_transactions
)
SELECT * EXCLUDE (filled, plausible),
    if(total_records = 0, 0, filled / 5 / total_records) AS completeness,
    if(total_records = 0, 0, plausible / 3 / total_records) AS validity,
    if(total_records = 0, 0, 1 - duplicate_records / total_records) AS consistency,
    (completeness + validity + consistency) / 3 AS overall_score
FROM counted
