-- Pending rows with requisite text, numbered per source in row order, cut into batches of 12.
WITH done AS (
  SELECT DISTINCT source, regexp_replace(course_code, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS k FROM processing_ledger WHERE ledger = 'processed'
), pending AS (
  SELECT r.* FROM requisite_rows r
  WHERE NOT EXISTS (SELECT 1 FROM done d WHERE d.k <> '' AND d.source = r.source AND d.k = regexp_replace(r.course_code, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))
    AND r.requisites IS NOT NULL AND regexp_replace(r.requisites, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') NOT IN ('', 'N/A') AND lower(regexp_replace(r.requisites, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) <> 'none'
), ranked AS (
  SELECT row_no, source, row_number() OVER (PARTITION BY source ORDER BY row_no) - 1 AS rk FROM pending
)
SELECT row_no, source, CAST(floor(rk / 12) AS BIGINT) AS batch_no, CAST(rk % 12 AS INTEGER) AS pos_in_batch FROM ranked
