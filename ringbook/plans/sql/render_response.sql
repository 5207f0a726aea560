-- uses: route_callbacks
SELECT event_id, route, '<?xml version="1.0" encoding="UTF-8"?><Response>' || CASE
    WHEN route LIKE 'play%' THEN '<Play url="https://example.invalid/audio/' || played_key || '.wav"/>'
    WHEN route LIKE 'reject%' THEN '<Say voice="en-US-Standard-C" playBeep="false">Invalid caller.</Say><Reject/>'
    END || '</Response>' AS reply
FROM route_callbacks
