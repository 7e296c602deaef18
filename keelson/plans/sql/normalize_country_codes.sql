-- Alpha-3 country codes mapped to alpha-2 regardless of case; anything else unchanged.
SELECT p.postback_id, p.country, coalesce(c.alpha2, p.country) AS country_code
FROM install_postbacks p LEFT JOIN country_codes c ON upper(p.country) = c.alpha3
