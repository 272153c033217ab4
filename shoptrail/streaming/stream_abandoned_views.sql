SELECT DISTINCT user_id, viewed_id AS goods_id, ts AS view_ts
FROM timely_requests AS seen
WHERE user_id IS NOT NULL AND viewed_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM timely_requests AS pay
                  WHERE pay.user_id = seen.user_id AND pay.paid_id = seen.viewed_id
                    AND pay.ts BETWEEN seen.ts AND seen.ts + INTERVAL 1800 SECOND)
