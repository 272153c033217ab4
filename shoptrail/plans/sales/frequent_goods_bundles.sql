WITH bought AS (
    SELECT DISTINCT user_id, paid_id AS id FROM requests WHERE user_id IS NOT NULL AND paid_id <> ''
), twos AS (
    SELECT user_id, have.id || '/' || more.id AS bundle, more.id
    FROM bought AS have JOIN bought AS more USING (user_id)
    WHERE more.id > have.id
    QUALIFY count(*) OVER (PARTITION BY have.id, more.id) >= 3
), threes AS (
    SELECT user_id, have.bundle || '/' || more.id AS bundle, more.id
    FROM twos AS have JOIN bought AS more USING (user_id)
    WHERE more.id > have.id
    QUALIFY count(*) OVER (PARTITION BY have.bundle, more.id) >= 3
), fours AS (
    SELECT user_id, have.bundle || '/' || more.id AS bundle, more.id
    FROM threes AS have JOIN bought AS more USING (user_id)
    WHERE more.id > have.id
    QUALIFY count(*) OVER (PARTITION BY have.bundle, more.id) >= 3
)
SELECT bundle, len(string_split(bundle, '/'))::INTEGER AS bundle_size, count(*) AS buyers,
       count(*) / (SELECT count(DISTINCT user_id) FROM bought) AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY bundle
