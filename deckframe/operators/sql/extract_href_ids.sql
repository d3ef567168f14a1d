-- Ids of any quoted lower-case href to a deck path in search pages.
WITH p AS (SELECT DISTINCT seq, body FROM deck_responses WHERE kind = 'search_html' AND http_status = 200)
SELECT DISTINCT seq, unnest(regexp_extract_all(body, 'href=["'']/decks/([0-9]+)/', 1)) AS deck_id FROM p
