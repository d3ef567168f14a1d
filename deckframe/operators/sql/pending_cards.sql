-- Distinct stored card entries without an oracle id.
SELECT DISTINCT deck_id, name, qty, zone FROM deck_cards WHERE oracle_id IS NULL
