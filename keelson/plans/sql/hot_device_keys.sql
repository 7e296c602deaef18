-- The 20 device ids with the most install rows.
SELECT CAST(row_number() OVER (ORDER BY n_installs DESC, dev_id COLLATE "C" ASC) AS INTEGER) AS "rank",
       dev_id, n_installs, n_apps
FROM (SELECT dev_id, count(*) AS n_installs, count(DISTINCT advertiser_app_store_id) AS n_apps
      FROM install_postbacks WHERE dev_id IS NOT NULL GROUP BY dev_id)
ORDER BY n_installs DESC, dev_id COLLATE "C" ASC
LIMIT 20
