-- The catalog with face names and a validity flag.
SELECT catalog_pos, oracle_id, name, printed_name,
       coalesce(list_filter(list_transform(card_faces, lambda f: f.name), lambda x: x IS NOT NULL), []) AS face_names,
       coalesce(oracle_id IS NOT NULL AND oracle_id <> '', false) AS valid
FROM card_catalog
