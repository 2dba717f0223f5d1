WITH active AS (
    SELECT DISTINCT blockchain, lower(unnest([from_address, to_address])) AS address,
           block_timestamp::DATE AS day
    FROM earliest_copies
    WHERE block_timestamp IS NOT NULL
), counts AS (
    SELECT blockchain, cohort_day, (day - cohort_day)::INT AS day_offset, count(*) AS active_count
    FROM (SELECT *, min(day) OVER (PARTITION BY blockchain, address) AS cohort_day
          FROM active WHERE address <> '0x' || repeat('0', 40))
    GROUP BY ALL
)
SELECT c.*, s.active_count AS cohort_size, c.active_count / s.active_count AS retention
FROM counts c
JOIN counts s USING (blockchain, cohort_day)
WHERE s.day_offset = 0
