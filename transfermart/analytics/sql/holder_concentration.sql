WITH shares AS (
    SELECT *, balance::DOUBLE / (sum(balance) OVER token)::DOUBLE AS share,
           row_number() OVER (token ORDER BY balance DESC, holder) AS place
    FROM held_positions
    WINDOW token AS (PARTITION BY token_address)
)
SELECT token_address, count(*) AS holder_count, sum(balance) AS total_held,
       arg_min(holder, place) AS top_holder, sum(share) FILTER (place <= 10) AS top_ten_share,
       sum(share * share) AS herfindahl
FROM shares
GROUP BY ALL
