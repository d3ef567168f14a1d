-- Copies and cost per card type in the average deck of each commander.
WITH led AS (
  SELECT DISTINCT oracle_id AS commander_id, deck_id FROM deck_commanders
), sizes AS (
  SELECT commander_id, count(*) AS decks FROM led GROUP BY commander_id
), typed AS (
  SELECT c.deck_id, c.qty, d.price_usd, coalesce(nullif(regexp_extract(
           split_part(split_part(d.type_line, ' // ', 1), ' — ', 1), '(\S+)\s*$', 1), ''), 'Unknown') AS card_type
  FROM deck_cards c LEFT JOIN card_details d ON c.oracle_id = d.oracle_id
)
SELECT l.commander_id, t.card_type, s.decks, sum(t.qty) / s.decks AS avg_copies,
       sum(t.qty * coalesce(t.price_usd, 0)) / s.decks AS avg_cost,
       coalesce(sum(t.qty) FILTER (WHERE t.price_usd IS NULL), 0) AS unpriced_copies
FROM led l JOIN typed t ON t.deck_id = l.deck_id JOIN sizes s ON s.commander_id = l.commander_id
GROUP BY l.commander_id, t.card_type, s.decks
