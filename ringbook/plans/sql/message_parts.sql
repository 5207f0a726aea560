-- Each ledger row with the four parts of its audio key.
SELECT *, if(phone_type = 'own', 'own', 'other') AS heard_owner,
       if(language = 'fulfulde', 'fulfulde', 'hausa') AS heard_language,
       CASE WHEN site IN ('kuri', 'kurjale', 'jalingo', 'sangaru') THEN site
            WHEN language = 'fulfulde' THEN 'jalingo' ELSE 'kuri' END AS heard_site,
       if(call_type IN ('drop', 'wk1', 'wk2', 'wk3'), call_type, 'wk4') AS heard_type
FROM calls
