-- Forced merge: the last incoming row per key replaces or adds the whole row.
WITH base AS (
  SELECT source, course_code, min(ordinal) AS pos, arg_max(record_no, ordinal) AS record_no,
         arg_max(prerequisites, ordinal) AS prerequisites
  FROM golden_records WHERE dataset = 'base' AND course_code IS NOT NULL AND course_code <> ''
  GROUP BY ALL
), batch AS (
  SELECT source, min(dataset) AS dataset FROM golden_records WHERE dataset <> 'base' GROUP BY source
), inc AS (
  SELECT g.source, g.course_code, min(g.ordinal) AS pos, arg_max(g.record_no, g.ordinal) AS record_no,
         arg_max(g.prerequisites, g.ordinal) AS prerequisites
  FROM golden_records g JOIN batch b USING (source, dataset)
  WHERE g.course_code IS NOT NULL AND g.course_code <> '' GROUP BY ALL
), merged AS (
  SELECT coalesce(b.source, i.source) AS source, coalesce(b.course_code, i.course_code) AS course_code,
         CASE WHEN b.course_code IS NULL THEN 1 ELSE 0 END AS side, coalesce(b.pos, i.pos) AS pos,
         CASE WHEN i.course_code IS NOT NULL THEN i.record_no ELSE b.record_no END AS record_no,
         CASE WHEN i.course_code IS NOT NULL THEN i.prerequisites ELSE b.prerequisites END AS prerequisites
  FROM base b FULL JOIN inc i ON b.source = i.source AND b.course_code = i.course_code
)
SELECT source, course_code, row_number() OVER (PARTITION BY source ORDER BY side, pos, course_code) AS position,
       record_no, prerequisites
FROM merged
