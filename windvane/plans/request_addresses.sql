-- Request address of every location by encoded name, metric units, no key.
SELECT loc_id, 'https://api.example.test/data/2.5/weather?q=' || url_encode(city) || '&units=metric' AS url
FROM locations
