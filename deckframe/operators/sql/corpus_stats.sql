-- Deck, card-row, resolved-row and unmapped-name counts with the resolved share.
WITH c AS (SELECT count(*) AS total_cards, count(oracle_id) AS normalized_cards FROM deck_cards)
SELECT (SELECT count(*) FROM decks) AS total_decks, c.total_cards, c.normalized_cards,
       (SELECT count(*) FROM unmapped_cards) AS unmapped_unique_names,
       CASE WHEN c.total_cards = 0 THEN 0.0
            ELSE CAST(c.normalized_cards AS DOUBLE) / CAST(c.total_cards AS DOUBLE) * 100 END AS normalization_percentage
FROM c
