-- uses: callbacks=parse_callbacks render_response
SELECT event_id, callerNumber, route, played_key, reply,
       if(route IN ('play', 'play_fallback', 'end_recorded'), n_matches, 0) AS n_written
FROM callbacks JOIN route_callbacks USING (event_id) JOIN render_response USING (event_id, route)
