"""DuckDB SQL for the dense vector queries."""

from topicmill.plans.common_sql import VECTOR_CTES, dct, nearest_class

_ELEMENT_CTES = f"""{VECTOR_CTES},
elements AS (
    SELECT vector_id, norm, len(features) AS n, unnest(features) AS x,
           (generate_subscripts(features, 1) - 1)::integer AS pos
    FROM valid),
places AS (SELECT DISTINCT n, pos FROM elements),
basis AS (
    SELECT n, a.pos, b.pos AS k, sqrt(if(b.pos = 0, 1, 2) / n) * cos(pi() * (a.pos + 0.5) * b.pos / n) AS wave
    FROM places a JOIN places b USING (n)),
spectra AS (SELECT vector_id, norm, n, k, sum(x * wave) AS c FROM elements JOIN basis USING (n, pos) GROUP BY ALL)"""

_CLASS_CTES = f"{VECTOR_CTES}, {nearest_class('usable')}"

COEFFICIENTS = f"WITH {_ELEMENT_CTES} SELECT vector_id, k, if(abs(c) <= 1e-9 * norm, 0, c) AS coefficient FROM spectra"

FIRST_COEFFICIENTS = f"{COEFFICIENTS} WHERE vector_id IN (SELECT vector_id FROM valid ORDER BY vector_id LIMIT 3)"

RESTORED_VALUES = f"""
WITH {_ELEMENT_CTES}
SELECT vector_id, b.pos, if(abs(sum(x * wave)) <= 1e-9 * norm, 0, sum(x * wave)) AS restored
FROM elements e JOIN basis b ON e.n = b.n AND e.pos = b.k GROUP BY vector_id, b.pos, norm"""

COMPRESSION_ERRORS = f"""
WITH {_ELEMENT_CTES},
cut AS (
    SELECT *, ceil(n * keep_percent / 100)::integer AS kept FROM spectra, (VALUES (25), (50), (100)) t(keep_percent)),
restored AS (
    SELECT vector_id, keep_percent, kept, pos, sum(c * wave) AS y
    FROM cut JOIN basis USING (n, k) WHERE k < kept GROUP BY ALL),
errors AS (
    SELECT vector_id, keep_percent, kept, norm, sqrt(avg(pow(y - x, 2))) AS rms, max(abs(y - x)) AS worst
    FROM restored JOIN elements USING (vector_id, pos) GROUP BY ALL)
SELECT vector_id, keep_percent, kept, if(rms <= 1e-6 * norm, 0, rms) AS rms_error,
       if(worst <= 1e-6 * norm, 0, worst) AS max_error
FROM errors"""

ENERGY_SPECTRUM = f"""
WITH {VECTOR_CTES},
spectra AS (SELECT unnest(range(32))::integer AS k, unnest({dct("features", "32")}) AS c FROM usable),
energies AS (SELECT k, avg(c * c) AS mean_energy FROM spectra GROUP BY k)
SELECT *, mean_energy / nullif(sum(mean_energy) OVER (), 0) AS energy_share,
       sum(mean_energy) OVER (ORDER BY k) / nullif(sum(mean_energy) OVER (), 0) AS cumulative_share
FROM energies"""

VALIDATION_REPORT = """
SELECT CASE WHEN features IS NULL THEN 'missing' WHEN len(features) = 0 THEN 'empty'
            WHEN list_count(features) < len(features) THEN 'null_element'
            WHEN len(list_filter(features, lambda x: NOT isfinite(x))) > 0 THEN 'not_finite'
            WHEN len(list_filter(features, lambda x: x != 0)) = 0 THEN 'zero' ELSE 'ok' END AS status,
       coalesce(len(features), 0)::integer AS dimensions,
       count(*) AS vectors, count(*) - count(label) AS unlabelled, min(vector_id) AS first_vector_id
FROM feature_vectors GROUP BY ALL"""

NORMALIZED_ELEMENTS = f"""
WITH {_ELEMENT_CTES}
SELECT vector_id, pos, if(x = 0, 0, x / norm) AS unit_l2,
       if(x = 0, 0, x / sum(abs(x)) OVER (PARTITION BY vector_id)) AS unit_l1,
       if(x = 0, 0, x / max(abs(x)) OVER (PARTITION BY vector_id)) AS unit_max
FROM elements"""

LABEL_PROFILE = f"""
WITH {_CLASS_CTES}
SELECT label, pos::integer AS pos, count(*) AS vectors, avg(x) AS mean_value, stddev_pop(x) AS std_value,
       min(x) AS min_value, list(x ORDER BY x)[(count(*) + 1) // 2] AS median_value, max(x) AS max_value
FROM cells WHERE label IS NOT NULL GROUP BY label, pos"""

NEAREST_CENTROIDS = f"""
WITH {VECTOR_CTES}, {nearest_class("usable", "round(sq_distance, 9)")}
SELECT vector_id, class AS nearest_label, if(sq_distance < 1e-9, 0, sq_distance) AS sq_distance, class = label AS agrees
FROM nearest"""

CLASS_POSTERIORS = f"""
WITH {_CLASS_CTES},
logs AS (
    SELECT vector_id, class, ln(size / (SELECT count(label) FROM usable))
           - sum(ln(2 * pi() * (variance + 0.01)) + pow(x - mean, 2) / (variance + 0.01)) / 2 AS score
    FROM cells JOIN classes USING (pos) GROUP BY vector_id, class, size),
shifted AS (SELECT *, max(score) OVER (PARTITION BY vector_id) AS peak FROM logs)
SELECT vector_id, first(class ORDER BY score DESC, class) AS best_label, 1 / sum(exp(score - peak)) AS probability,
       peak + ln(sum(exp(score - peak))) AS log_density
FROM shifted GROUP BY vector_id, peak"""

SILHOUETTES = f"""
WITH {_CLASS_CTES},
labelled AS MATERIALIZED (SELECT * FROM usable WHERE label IS NOT NULL),
gaps AS (
    SELECT p.vector_id, p.label = q.label AS is_own, avg(pow(list_distance(p.features, q.features), 2)) AS gap
    FROM labelled p JOIN labelled q ON p.vector_id != q.vector_id GROUP BY p.vector_id, p.label, q.label),
sides AS (SELECT vector_id, min(gap) FILTER (is_own) AS a, min(gap) FILTER (NOT is_own) AS b FROM gaps GROUP BY ALL)
SELECT label, count(*) AS vectors, avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)) AS silhouette,
       sum(sq_distance) AS cost
FROM distances LEFT JOIN sides USING (vector_id) WHERE class = label GROUP BY label"""

OUTLIERS = f"""
WITH {_CLASS_CTES}
SELECT vector_id, class AS nearest_label, sqrt(sq_distance) AS distance,
       avg(distance) OVER (PARTITION BY class) + 3 * stddev_pop(distance) OVER (PARTITION BY class) AS threshold
FROM nearest QUALIFY distance - threshold > 1e-9"""

SCATTER_COUNTS = f"""
WITH {VECTOR_CTES},
cells AS (SELECT vector_id, unnest(features) AS x, (generate_subscripts(features, 1) - 1)::integer AS pos FROM usable),
ranges AS (SELECT pos, min(x) AS low, nullif(max(x) - min(x), 0) AS span FROM cells GROUP BY pos),
binned AS (
    SELECT *, least(floor(round(coalesce(10 * (x - low) / span, 0), 9)), 9)::integer AS bin
    FROM cells JOIN ranges USING (pos)),
pairs AS (
    SELECT a.pos AS pos_x, b.pos AS pos_y, a.bin AS bin_x, b.bin AS bin_y, a.x / a.span AS x, b.x / b.span AS y
    FROM binned a JOIN binned b ON a.vector_id = b.vector_id AND a.pos <= b.pos),
correlations AS (SELECT pos_x, pos_y, corr(x, y) AS r FROM pairs GROUP BY ALL)
SELECT pos_x, pos_y, bin_x, bin_y, count(*) AS vectors, if(abs(r) < 1e-9, 0, r) AS correlation
FROM pairs JOIN correlations USING (pos_x, pos_y) GROUP BY ALL"""
