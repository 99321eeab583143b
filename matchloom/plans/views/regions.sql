-- Each server with its routing region.
SELECT region, unnest(servers) AS server
FROM (VALUES
    ('europe', ['EUW1', 'EUN1', 'RU', 'TR1']),
    ('americas', ['NA1', 'BR1', 'LA1', 'LA2']),
    ('asia', ['KR', 'JP1']),
    ('sea', ['OC1', 'PH2', 'SG2', 'TH2', 'TW2', 'VN2'])
) AS routing(region, servers)
