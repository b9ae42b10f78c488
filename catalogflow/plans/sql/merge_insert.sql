-- Insert merge of the first incoming batch into the de-duplicated base.
WITH base AS (
  SELECT source, course_code, min(ordinal) AS pos, arg_max(record_no, ordinal) AS record_no,
         arg_max(prerequisites, ordinal) AS prerequisites
  FROM golden_records WHERE dataset = 'base' AND course_code IS NOT NULL AND course_code <> ''
  GROUP BY ALL
), batch AS (
  SELECT source, min(dataset) AS dataset FROM golden_records WHERE dataset <> 'base' GROUP BY source
), inc AS (
  SELECT g.source, g.course_code, min(g.ordinal) AS pos, arg_min(g.record_no, g.ordinal) AS record_no,
         arg_min(g.prerequisites, g.ordinal) AS prerequisites
  FROM golden_records g JOIN batch b USING (source, dataset)
  WHERE g.course_code IS NOT NULL AND g.course_code <> '' GROUP BY ALL
), merged AS (
  SELECT source, course_code, 0 AS side, pos, record_no, prerequisites FROM base
  UNION ALL
  SELECT i.source, i.course_code, 1, i.pos, i.record_no, i.prerequisites FROM inc i
  WHERE NOT EXISTS (SELECT 1 FROM base b WHERE b.source = i.source AND b.course_code = i.course_code)
)
SELECT source, course_code, row_number() OVER (PARTITION BY source ORDER BY side, pos, course_code) AS position,
       record_no, prerequisites
FROM merged
