-- Reference result of the append_auctioned_snapshot query, in DuckDB SQL over the raw input tables.
WITH payloads AS (
  SELECT feed, requested_type, timezone('UTC', version) AS version, body,
         CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS is_array,
         json_valid(body) AS is_json
  FROM (SELECT DISTINCT feed, requested_type, version, body FROM auction_payloads) landed),
elements AS (
  SELECT feed, requested_type, version, unnest(elems) AS blob, unnest(generate_series(1, len(elems))) AS pos
  FROM (SELECT *, CAST(json_extract(body, '$[*]') AS VARCHAR[]) AS elems FROM payloads WHERE is_array) arrays),
records AS (
  SELECT feed, requested_type, version, CAST(pos AS INTEGER) AS pos,
         json_extract_string(blob, '$.type') AS "type",
         json_extract_string(blob, '$.term') AS "term",
         json_extract_string(blob, '$.reopening') AS "reopening",
         json_extract_string(blob, '$.cusip') AS "cusip",
         json_extract_string(blob, '$.issueDate') AS "issueDate",
         json_extract_string(blob, '$.announcementDate') AS "announcementDate",
         json_extract_string(blob, '$.auctionDate') AS "auctionDate",
         json_extract_string(blob, '$.offeringAmount') AS "offeringAmount",
         json_extract_string(blob, '$.highYield') AS "highYield",
         json_extract_string(blob, '$.highDiscountMargin') AS "highDiscountMargin",
         json_extract_string(blob, '$.interestRate') AS "interestRate",
         json_extract_string(blob, '$.highPrice') AS "highPrice",
         blob
  FROM elements),
checks AS (
  SELECT *, (term IS NULL OR regexp_matches(term, '^.+-(Week|Day|Year)')) AS term_ok,
            (cusip IS NULL OR regexp_full_match(cusip, '[A-Za-z0-9]{9}')) AS cusip_ok
  FROM records),
per_version AS (
  SELECT version, count(*) AS n_payloads, count(*) FILTER (WHERE NOT is_array) AS n_bad_payloads
  FROM payloads GROUP BY 1),
per_records AS (
  SELECT version, count(*) AS n_records, count(*) FILTER (WHERE NOT term_ok) AS n_bad_term,
         count(*) FILTER (WHERE NOT cusip_ok) AS n_bad_cusip
  FROM checks GROUP BY 1),
gate AS (
  SELECT v.version, v.n_payloads, v.n_bad_payloads, coalesce(r.n_records, 0) AS n_records,
         coalesce(r.n_bad_term, 0) AS n_bad_term, coalesce(r.n_bad_cusip, 0) AS n_bad_cusip,
         v.n_bad_payloads = 0 AND coalesce(r.n_bad_term, 0) = 0 AND coalesce(r.n_bad_cusip, 0) = 0 AS accepted
  FROM per_version v LEFT JOIN per_records r ON v.version = r.version),
snap_a AS (
  SELECT version, NULLIF("type", '') AS "type", NULLIF("term", '') AS "term", NULLIF("reopening", '') AS "reopening", NULLIF("cusip", '') AS "cusip",
         CAST(try_strptime("issueDate", '%Y-%m-%dT%H:%M:%S') AS TIMESTAMP) AS "issueDate",
         TRY_CAST("highYield" AS DOUBLE) AS "highYield", TRY_CAST("highDiscountMargin" AS DOUBLE) AS "highDiscountMargin",
         TRY_CAST("interestRate" AS DOUBLE) AS "interestRate", TRY_CAST("highPrice" AS DOUBLE) AS "highPrice", blob
  FROM records WHERE feed = 'auctioned'),
snap_u AS (
  SELECT version, NULLIF("type", '') AS "type", NULLIF("term", '') AS "term", NULLIF("reopening", '') AS "reopening", NULLIF("cusip", '') AS "cusip", NULLIF("offeringAmount", '') AS "offeringAmount",
         CAST(try_strptime("announcementDate", '%Y-%m-%dT%H:%M:%S') AS TIMESTAMP) AS "announcementDate", CAST(try_strptime("auctionDate", '%Y-%m-%dT%H:%M:%S') AS TIMESTAMP) AS "auctionDate",
         CAST(try_strptime("issueDate", '%Y-%m-%dT%H:%M:%S') AS TIMESTAMP) AS "issueDate", blob
  FROM records WHERE feed = 'upcoming'),
stored_a AS (SELECT * FROM snap_a WHERE version IN (SELECT version FROM gate WHERE accepted)),
stored_u AS (SELECT * FROM snap_u WHERE version IN (SELECT version FROM gate WHERE accepted))
SELECT version, "type", term, reopening, cusip, "issueDate", "highYield", "highDiscountMargin", "interestRate", "highPrice", blob FROM stored_a
