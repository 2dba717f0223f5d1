-- The archive's Transfer logs, with the amount of a word as a double and of any length exactly.
WITH digits AS (
    SELECT *, regexp_full_match(data, '0x[0-9a-fA-F]{1,64}') AS is_word,
           CASE WHEN regexp_full_match(data, '0x[0-9a-fA-F]+')
                THEN lower(ltrim(substr(data, 3), '0')) END AS significant
    FROM staged_logs
    WHERE topics[1] = '0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef'
)
SELECT *,
    CASE WHEN is_word THEN list_sum([
        ('0x' || substr(lpad(significant, 64, '0'), 8 * i + 1, 8))::BIGINT * pow(2, 32 * (7 - i))
        FOR i IN range(8)]) END AS word_amount,
    CASE WHEN length(significant) <= 32
          AND lpad(significant, 32, '0') < '4b3b4ca85a86c47a098a224000000000'
         THEN (('0x' || left(lpad(significant, 32, '0'), 16))::UBIGINT::HUGEINT
               * 18446744073709551616::HUGEINT
               + ('0x' || right(lpad(significant, 32, '0'), 16))::UBIGINT)::DECIMAL(38, 0)
    END AS exact_amount
FROM digits
