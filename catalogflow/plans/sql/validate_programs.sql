-- Program tile rule violations: required fields, allowed types, well-formed links.
WITH t AS (SELECT tile_id, source, name, coalesce(types, []::VARCHAR[]) AS types, page_url, calendar_url FROM program_tiles),
v AS (
  SELECT tile_id, source, 'required:name' AS rule FROM t
  WHERE coalesce(regexp_replace(name, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') = ''
  UNION ALL
  SELECT tile_id, source, 'required:programTypes' FROM t WHERE len(types) = 0
  UNION ALL
  SELECT tile_id, source, 'enum:programTypes' FROM t
  WHERE len(list_filter(types, lambda x: x NOT IN ('Major', 'Minor', 'Cooperative', 'Concentration', 'Certificate',
                                                   'Diploma', 'Doctoral', 'Master’s'))) > 0
  UNION ALL
  SELECT tile_id, source, 'format:url' FROM t
  WHERE page_url IS NULL OR NOT regexp_matches(page_url, '^https?://[^/\s]+(/\S*)?$')
  UNION ALL
  SELECT tile_id, source, 'format:calendar_url' FROM t
  WHERE calendar_url IS NOT NULL AND NOT regexp_matches(calendar_url, '^https?://[^/\s]+(/\S*)?$')
)
SELECT tile_id, source, rule FROM v
