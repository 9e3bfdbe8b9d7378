SELECT window_start,
       concat_ws(chr(10), repeat('*', 75), 'Processing time: ' || max(waited_ms), 'Expected time: 10000',
                 'Processed messages: ' || count(*), 'Message example: ' || first(raw ORDER BY arrival),
                 'Recovered json: ' || first(compact ORDER BY arrival)) AS report
FROM usable GROUP BY window_start
