-- Commander proposals for decks without stored commanders: command-zone rows, else the first card.
WITH lacking AS (
  SELECT id AS deck_id FROM decks WHERE id NOT IN (SELECT deck_id FROM deck_commanders)
), rows AS (SELECT dc.* FROM deck_cards dc JOIN lacking USING (deck_id)),
per AS (SELECT deck_id, count(*) FILTER (WHERE zone = 'command') AS ncmd, min(pos) AS first_pos FROM rows GROUP BY deck_id)
SELECT r.deck_id, r.pos, r.name, r.oracle_id,
       CASE WHEN p.ncmd > 0 THEN 'command_zone' ELSE 'first_card' END AS method
FROM rows r JOIN per p USING (deck_id)
WHERE (p.ncmd > 0 AND r.zone = 'command') OR (p.ncmd = 0 AND r.pos = p.first_pos)
