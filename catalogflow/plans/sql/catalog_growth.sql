-- Courses listed, added and removed per institution and run, against the previous run.
WITH k AS (
  SELECT DISTINCT source, run_id, regexp_replace(code, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS code FROM course_records
  WHERE coalesce(regexp_replace(code, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') <> '' AND coalesce(regexp_replace(name, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') <> ''
), runs AS (
  SELECT source, run_id, row_number() OVER (PARTITION BY source ORDER BY run_id) AS rk
  FROM (SELECT DISTINCT source, run_id FROM k)
), p AS (
  SELECT k.source, k.code, r.rk,
         lag(r.rk) OVER (PARTITION BY k.source, k.code ORDER BY r.rk) AS prev_rk,
         lead(r.rk) OVER (PARTITION BY k.source, k.code ORDER BY r.rk) AS next_rk
  FROM k JOIN runs r USING (source, run_id)
)
SELECT r.source, r.run_id,
       (SELECT count(*) FROM p WHERE p.source = r.source AND p.rk = r.rk) AS courses,
       (SELECT count(*) FROM p WHERE p.source = r.source AND p.rk = r.rk AND (p.prev_rk IS NULL OR p.prev_rk < p.rk - 1)) AS added,
       (SELECT count(*) FROM p WHERE p.source = r.source AND p.rk = r.rk - 1 AND (p.next_rk IS NULL OR p.next_rk > p.rk + 1)) AS removed
FROM runs r
