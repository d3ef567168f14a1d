-- Commander names of the list files: stripped lines without blanks and comments.
WITH f AS (SELECT path, string_split_regex(content, '\r\n|\r|\n') AS lines FROM saved_files
           WHERE path LIKE 'lists/%' AND path LIKE '%.txt'),
l AS (SELECT path, CAST(generate_subscripts(lines, 1) AS INTEGER) AS line_no, unnest(lines) AS line FROM f),
s AS (SELECT path, line_no,
             regexp_replace(line, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') AS name
      FROM l)
SELECT path, line_no, name FROM s WHERE name <> '' AND NOT starts_with(name, '#')
