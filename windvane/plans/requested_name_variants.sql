-- Requested city texts that differ from the registry name of their location.
SELECT r.loc_id, r.city AS requested, l.city AS registry_city, count(*) AS n_requests
FROM distinct_responses r JOIN locations l USING (loc_id)
WHERE r.city IS DISTINCT FROM l.city
GROUP BY r.loc_id, r.city, l.city
