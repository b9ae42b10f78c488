-- Course headings split into code, name and credit text.
WITH h AS (
  SELECT DISTINCT heading, regexp_replace(heading, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t FROM course_records
)
SELECT heading,
       CASE WHEN regexp_matches(t, '^(\S+)\s+(.+?) \(([\d.]+ .*?)\)$') THEN regexp_extract(t, '^(\S+)\s+(.+?) \(([\d.]+ .*?)\)$', 1) ELSE '' END AS code,
       CASE WHEN regexp_matches(t, '^(\S+)\s+(.+?) \(([\d.]+ .*?)\)$') THEN regexp_extract(t, '^(\S+)\s+(.+?) \(([\d.]+ .*?)\)$', 2) ELSE t END AS name,
       CASE WHEN regexp_matches(t, '^(\S+)\s+(.+?) \(([\d.]+ .*?)\)$') THEN regexp_extract(t, '^(\S+)\s+(.+?) \(([\d.]+ .*?)\)$', 3) ELSE '' END AS credits
FROM h
