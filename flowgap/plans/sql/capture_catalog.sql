-- Distinct captures with directory, file name and kind.
WITH cf AS (SELECT DISTINCT ON (capture_id) capture_id, path, size_bytes, modified_at FROM capture_files),
nm AS (SELECT *, regexp_extract(path, '([^/]*)$', 1) AS name FROM cf),
lay AS (
  SELECT *, regexp_full_match(name, 'dumpfile_[0-9]+_[0-9]+_[0-9]+(\..*)?') AS flat,
    CASE WHEN position('/' IN path) > 0 THEN regexp_extract(path, '([^/]*)/[^/]*$', 1) END AS parent
  FROM nm
),
ep0 AS (
  SELECT capture_id, path, name, flat,
    CASE WHEN flat THEN 'flat' ELSE 'main' END AS layout,
    CASE WHEN flat THEN regexp_extract(name, '^(dumpfile_[0-9]+_[0-9]+_[0-9]+)', 1) ELSE parent END AS experiment,
    CASE WHEN flat THEN string_split(regexp_extract(name, '^(dumpfile_[0-9]+_[0-9]+_[0-9]+)', 1), '_')[2:4]
         ELSE string_split(replace(parent, ',', '_'), '_')[1:4] END AS t
  FROM lay
),
ep AS (
  SELECT capture_id, path, name, layout, experiment,
    CASE WHEN regexp_full_match(t[1], '[0-9]+') THEN TRY_CAST(t[1] AS BIGINT) END AS lbw,
    CASE WHEN regexp_full_match(t[2], '[0-9]+') THEN TRY_CAST(t[2] AS BIGINT) END AS nflow,
    CASE WHEN regexp_full_match(t[3], '[0-9]+') THEN TRY_CAST(t[3] AS BIGINT) END AS flowbw,
    CASE WHEN NOT flat AND regexp_full_match(t[4], '[0-9]+') THEN TRY_CAST(t[4] AS BIGINT) END AS main_flow_bw
  FROM ep0
)
SELECT capture_id, path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS experiment_dir, name AS file_name,
  CASE WHEN lower(name) LIKE '%.npz' THEN 'archive' WHEN lower(name) LIKE '%.csv' THEN 'csv'
       WHEN position('.' IN name) = 0 THEN 'raw' ELSE 'other' END AS kind,
  size_bytes, modified_at
FROM nm
