-- Batches merged one at a time in name order (insert mode): the earliest dataset holding a key wins.
WITH base AS (
  SELECT source, course_code, 'base' AS dataset, 0 AS later, min(ordinal) AS pos,
         arg_max(raw_requisite, ordinal) AS raw_requisite, arg_max(prerequisites, ordinal) AS prerequisites
  FROM golden_records WHERE dataset = 'base' AND course_code IS NOT NULL AND course_code <> ''
  GROUP BY source, course_code
), inc AS (
  SELECT source, course_code, dataset, 1 AS later, min(ordinal) AS pos,
         arg_min(raw_requisite, ordinal) AS raw_requisite, arg_min(prerequisites, ordinal) AS prerequisites
  FROM golden_records WHERE dataset <> 'base' AND course_code IS NOT NULL AND course_code <> ''
  GROUP BY source, course_code, dataset
), cand AS (SELECT * FROM base UNION ALL SELECT * FROM inc),
win AS (
  SELECT *, row_number() OVER (PARTITION BY source, course_code ORDER BY later, dataset, pos) AS rn FROM cand
)
SELECT source, course_code,
       row_number() OVER (PARTITION BY source ORDER BY later, dataset, pos, course_code) AS position,
       raw_requisite, prerequisites, dataset AS from_dataset
FROM win WHERE rn = 1
