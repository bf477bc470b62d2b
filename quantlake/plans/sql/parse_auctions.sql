-- Reference result of the parse_auctions query, in DuckDB SQL over the raw input tables.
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
  FROM elements)
SELECT feed, requested_type, version, pos, "type", "term", "reopening", "cusip", "issueDate", "announcementDate", "auctionDate", "offeringAmount", "highYield", "highDiscountMargin", "interestRate", "highPrice", blob FROM records
