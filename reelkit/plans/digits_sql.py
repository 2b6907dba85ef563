"""Reference SQL for the digit-image queries, in the DuckDB dialect, over a
view ``digit_images``. The fixed stand-in model has weights
W[c][j] = ((7c + 3j + c·j) mod 11 − 5) / 10 and no bias."""

VALID = """
valid AS (
  SELECT DISTINCT ON (image_id) image_id, split, label, pixels
  FROM digit_images
  WHERE label IS NOT NULL AND pixels IS NOT NULL AND len(pixels) = 784
    AND list_bool_and(list_transform(pixels, lambda x: x IS NOT NULL)))"""

FEATURES = """
feats AS (
  SELECT image_id, split, label, j - 1 AS j, (CAST(x AS DOUBLE) / 255 - 0.1307) / 0.3081 AS f
  FROM (SELECT image_id, split, label, unnest(pixels) AS x,
               generate_subscripts(pixels, 1) AS j FROM valid))"""

LOGITS = """
logit_rows AS (
  SELECT image_id, split, label, c, sum(((7 * c + 3 * j + c * j) % 11 - 5) / 10.0 * f) AS logit
  FROM feats, range(10) AS t(c) GROUP BY image_id, split, label, c),
scored AS (
  SELECT *, CAST(list_position(logits, top) - 1 AS INTEGER) AS prediction
  FROM (SELECT image_id, split, label, list(logit ORDER BY c) AS logits, max(logit) AS top
        FROM logit_rows GROUP BY image_id, split, label))"""

_BASE = f"WITH {VALID.strip()}, {FEATURES.strip()}, {LOGITS.strip()}"

LABELLED_SPLITS = f"""
WITH {VALID.strip()}
SELECT image_id, split, label, pixels FROM valid"""

IMAGE_QUARANTINE = """
SELECT image_id, split, reason FROM (
  SELECT DISTINCT ON (image_id) image_id, split,
    CASE WHEN pixels IS NULL THEN 'missing_pixels'
         WHEN len(pixels) <> 784 THEN 'wrong_length'
         WHEN NOT list_bool_and(list_transform(pixels, lambda x: x IS NOT NULL))
           THEN 'null_pixel'
         WHEN label IS NULL THEN 'missing_label' END AS reason
  FROM digit_images)
WHERE reason IS NOT NULL"""

NORMALIZE_FEATURES = f"""
WITH {VALID.strip()}
SELECT image_id, split, label,
       list_transform(pixels, lambda x: (CAST(x AS DOUBLE) / 255 - 0.1307) / 0.3081) AS features
FROM valid"""

PIXEL_MEAN_STD = f"""
WITH {VALID.strip()},
px AS (SELECT CAST(unnest(pixels) AS DOUBLE) / 255 AS x FROM valid WHERE split = 'train')
SELECT CAST(count(*) AS BIGINT) AS n_values, avg(x) AS mean, stddev_pop(x) AS std FROM px"""

CLASS_BALANCE = f"""
WITH {VALID.strip()}
SELECT split, label, CAST(count(*) AS BIGINT) AS rows FROM valid GROUP BY split, label"""

MINI_BATCHES = f"""
WITH {VALID.strip()},
n AS (SELECT count(*) AS n FROM valid WHERE split = 'train'),
s AS (SELECT CAST(ceil(n / 3.0) AS BIGINT) AS s FROM n WHERE n > 0),
slots AS (SELECT e.epoch, k.shard, b.batch,
                 least(128, s.s - 128 * b.batch) AS batch_rows
          FROM s, range(1, 4) AS e(epoch), range(3) AS k(shard),
               range(CAST(ceil(s.s / 128.0) AS BIGINT)) AS b(batch))
SELECT CAST(epoch AS INTEGER) AS epoch, CAST(shard AS INTEGER) AS shard,
       CAST(batch AS INTEGER) AS batch, CAST(batch_rows AS BIGINT) AS batch_rows FROM slots"""

PREDICT_CLASS = f"""{_BASE}
SELECT image_id, logits, prediction FROM scored"""

ACCURACY = f"""{_BASE}
SELECT CAST(count(*) FILTER (WHERE prediction = label) AS BIGINT) AS correct,
       CAST(count(*) AS BIGINT) AS total,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE prediction = label) / count(*) END
         AS accuracy
FROM scored WHERE split = 'test'"""

CROSS_ENTROPY = f"""{_BASE}
SELECT CAST(count(*) AS BIGINT) AS rows,
       avg(top + ln(list_sum(list_transform(logits, lambda v: exp(v - top))))
           - logits[label + 1]) AS loss
FROM scored WHERE split = 'test'"""

CONFUSION_MATRIX = f"""{_BASE}
SELECT label, prediction, CAST(count(*) AS BIGINT) AS rows
FROM scored WHERE split = 'test' GROUP BY label, prediction"""

MEAN_GRADIENT = f"""{_BASE},
probs AS (
  SELECT r.image_id, r.c, exp(r.logit - s.top) / sum(exp(r.logit - s.top))
           OVER (PARTITION BY r.image_id) - CASE WHEN r.c = r.label THEN 1 ELSE 0 END AS d
  FROM logit_rows r JOIN scored s USING (image_id) WHERE r.split = 'train')
SELECT CAST(p.c AS INTEGER) AS class, CAST(f.j AS INTEGER) AS pixel, avg(p.d * f.f) AS grad
FROM probs p JOIN feats f USING (image_id) GROUP BY p.c, f.j"""
