-- Brute force: each deck's 5 nearest decks by TF-IDF cosine, cards in over half the decks dropped.
WITH tf AS (
  SELECT deck_id, oracle_id AS card, CAST(coalesce(sum(qty), 0) AS DOUBLE) AS tf
  FROM deck_cards WHERE oracle_id IS NOT NULL GROUP BY deck_id, oracle_id
), n AS (SELECT count(DISTINCT deck_id) AS n FROM tf),
df AS (SELECT card, count(*) AS df FROM tf GROUP BY card),
keep AS (SELECT df.card, ln((n.n + 1.0) / (df.df + 1.0)) AS idf FROM df, n WHERE CAST(df.df AS DOUBLE) / n.n <= 0.5),
w AS (SELECT tf.deck_id, tf.card, tf.tf * keep.idf AS w FROM tf JOIN keep USING (card)),
norm AS (SELECT deck_id, sqrt(sum(w * w)) AS norm FROM w GROUP BY deck_id HAVING sqrt(sum(w * w)) > 0),
u AS (SELECT w.deck_id, w.card, w.w / norm.norm AS u FROM w JOIN norm USING (deck_id)),
c AS (
  SELECT a.deck_id AS deck_a, b.deck_id AS deck_b, sum(a.u * b.u) AS cosine
  FROM u a JOIN u b ON a.card = b.card AND a.deck_id <> b.deck_id
  GROUP BY a.deck_id, b.deck_id HAVING sum(a.u * b.u) > 0
), r AS (SELECT *, row_number() OVER (PARTITION BY deck_a ORDER BY cosine DESC, deck_b) AS rn FROM c)
SELECT deck_a AS deck_id, CAST(rn AS INTEGER) AS rank, deck_b AS neighbor_id, cosine FROM r WHERE rn <= 5
