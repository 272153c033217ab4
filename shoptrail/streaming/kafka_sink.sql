SELECT 'shop_web' AS topic, NULL::VARCHAR AS key, line AS value FROM access_log
