-- Receipt lines and discount lines of the two exports, as plain SQL over the fragment text.
-- The fragments hold only <purchase>, <positions>, <position>, <loyalty>, <discounts>
-- and <discount> elements with double-quoted attributes, so a fragment is well formed
-- exactly when it matches the element structure below, a bare '&' being allowed in
-- attribute values (it is then read as a literal '&').
WITH sale_text AS (
  SELECT DISTINCT file_name, file_offset,
         trim(xml, ' ' || chr(9) || chr(10) || chr(13)) AS x
  FROM pos_export),
sale_checked AS (
  SELECT *,
         regexp_full_match(x, '<purchase(\s+[A-Za-z_][A-Za-z0-9_.:-]*\s*=\s*"[^"<]*")*\s*(/>|>\s*(<positions\s*(/>|>\s*(<position(\s+[A-Za-z_][A-Za-z0-9_.:-]*\s*=\s*"[^"<]*")*\s*/>\s*)*</positions\s*>)\s*)?</purchase\s*>)')
           AND NOT regexp_matches(regexp_replace(x, '&(lt|gt|amp|quot|apos|#[0-9]+|#x[0-9A-Fa-f]+);', '', 'g'),
                                  '&[A-Za-z_][A-Za-z0-9_.-]*;') AS readable,
         contains(regexp_replace(x, '&([A-Za-z_][A-Za-z0-9._-]*|#[0-9]+|#x[0-9A-Fa-f]+);', '', 'g'), '&') AS bare_amp
  FROM sale_text),
sale_status AS (
  SELECT file_name, file_offset, x,
         CASE WHEN readable AND NOT bare_amp THEN 'ok' WHEN readable THEN 'repaired' ELSE 'rejected' END AS status,
         regexp_extract(x, '^<purchase[^>]*>', 0) AS head
  FROM sale_checked),
sale_positions AS (
  SELECT file_name, file_offset, head, unnest(tags) AS tag, unnest(range(1, len(tags) + 1)) AS position_index
  FROM (SELECT *, regexp_extract_all(x, '<position(\s[^>]*)?/>') AS tags FROM sale_status WHERE status <> 'rejected')),
sale_attrs AS (
  SELECT file_name, file_offset, CAST(position_index AS INTEGER) AS position_index,
         CASE WHEN regexp_matches(head, '\soperDay\s*=') THEN regexp_extract(head, '\soperDay\s*=\s*"([^"]*)"', 1) END AS a_oper_day,
         CASE WHEN regexp_matches(head, '\sshop\s*=') THEN regexp_extract(head, '\sshop\s*=\s*"([^"]*)"', 1) END AS a_shop,
         CASE WHEN regexp_matches(head, '\scash\s*=') THEN regexp_extract(head, '\scash\s*=\s*"([^"]*)"', 1) END AS a_till,
         CASE WHEN regexp_matches(head, '\sshift\s*=') THEN regexp_extract(head, '\sshift\s*=\s*"([^"]*)"', 1) END AS a_shift,
         CASE WHEN regexp_matches(head, '\snumber\s*=') THEN regexp_extract(head, '\snumber\s*=\s*"([^"]*)"', 1) END AS a_receipt_no,
         CASE WHEN regexp_matches(head, '\sfiscalDocNum\s*=') THEN regexp_extract(head, '\sfiscalDocNum\s*=\s*"([^"]*)"', 1) END AS a_fiscal_doc,
         CASE WHEN regexp_matches(head, '\samount\s*=') THEN regexp_extract(head, '\samount\s*=\s*"([^"]*)"', 1) END AS a_receipt_total,
         CASE WHEN regexp_matches(head, '\sdiscountAmount\s*=') THEN regexp_extract(head, '\sdiscountAmount\s*=\s*"([^"]*)"', 1) END AS a_receipt_discount,
         CASE WHEN regexp_matches(tag, '\sorder\s*=') THEN regexp_extract(tag, '\sorder\s*=\s*"([^"]*)"', 1)
              WHEN regexp_matches(head, '\sorder\s*=') THEN regexp_extract(head, '\sorder\s*=\s*"([^"]*)"', 1) END AS a_line_no,
         CASE WHEN regexp_matches(tag, '\sgoodsCode\s*=') THEN regexp_extract(tag, '\sgoodsCode\s*=\s*"([^"]*)"', 1) END AS a_goods_code,
         CASE WHEN regexp_matches(tag, '\scount\s*=') THEN regexp_extract(tag, '\scount\s*=\s*"([^"]*)"', 1) END AS a_line_qty,
         CASE WHEN regexp_matches(tag, '\scost\s*=') THEN regexp_extract(tag, '\scost\s*=\s*"([^"]*)"', 1) END AS a_unit_price,
         CASE WHEN regexp_matches(tag, '\sdiscountValue\s*=') THEN regexp_extract(tag, '\sdiscountValue\s*=\s*"([^"]*)"', 1) END AS a_line_discount,
         CASE WHEN regexp_matches(tag, '\scostWithDiscount\s*=') THEN regexp_extract(tag, '\scostWithDiscount\s*=\s*"([^"]*)"', 1) END AS a_net_unit_price,
         CASE WHEN regexp_matches(tag, '\samount\s*=') THEN regexp_extract(tag, '\samount\s*=\s*"([^"]*)"', 1) END AS a_line_amount,
         CASE WHEN regexp_matches(tag, '\snds\s*=') THEN regexp_extract(tag, '\snds\s*=\s*"([^"]*)"', 1) END AS a_vat_rate,
         CASE WHEN regexp_matches(tag, '\sndsSum\s*=') THEN regexp_extract(tag, '\sndsSum\s*=\s*"([^"]*)"', 1) END AS a_vat_amount,
         CASE WHEN regexp_matches(tag, '\sbarCode\s*=') THEN regexp_extract(tag, '\sbarCode\s*=\s*"([^"]*)"', 1) END AS a_bar_code,
         CASE WHEN regexp_matches(tag, '\sdepartNumber\s*=') THEN regexp_extract(tag, '\sdepartNumber\s*=\s*"([^"]*)"', 1) END AS a_depart_number,
         CASE WHEN regexp_matches(tag, '\sdateCommit\s*=') THEN regexp_extract(tag, '\sdateCommit\s*=\s*"([^"]*)"', 1) END AS a_date_commit,
         CASE WHEN regexp_matches(tag, '\sinsertType\s*=') THEN regexp_extract(tag, '\sinsertType\s*=\s*"([^"]*)"', 1) END AS a_insert_type
  FROM sale_positions),
receipt_lines AS (
  SELECT
    TRY_CAST(TRY_STRPTIME(substr(a_oper_day, 1, 10), '%Y-%m-%d') AS DATE) AS oper_day,
    CASE WHEN regexp_full_match(trim(a_shop), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(split_part(trim(a_shop), '.', 1) AS BIGINT) END AS shop,
    CASE WHEN regexp_full_match(trim(a_till), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(split_part(trim(a_till), '.', 1) AS BIGINT) END AS till,
    CASE WHEN regexp_full_match(trim(a_shift), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(split_part(trim(a_shift), '.', 1) AS BIGINT) END AS shift,
    CASE WHEN regexp_full_match(trim(a_receipt_no), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(split_part(trim(a_receipt_no), '.', 1) AS BIGINT) END AS receipt_no,
    replace(replace(replace(replace(replace(a_fiscal_doc, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS fiscal_doc,
    CASE WHEN regexp_full_match(trim(a_receipt_total), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(a_receipt_total) AS DECIMAL(18,2)) END AS receipt_total,
    CASE WHEN regexp_full_match(trim(a_receipt_discount), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(a_receipt_discount) AS DECIMAL(18,2)) END AS receipt_discount,
    CASE WHEN regexp_full_match(trim(a_line_no), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(split_part(trim(a_line_no), '.', 1) AS BIGINT) END AS line_no,
    CASE WHEN regexp_full_match(trim(a_goods_code), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(split_part(trim(a_goods_code), '.', 1) AS BIGINT) END AS goods_code,
    CASE WHEN regexp_full_match(trim(a_line_qty), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(a_line_qty) AS DECIMAL(18,3)) END AS line_qty,
    CASE WHEN regexp_full_match(trim(a_unit_price), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(a_unit_price) AS DECIMAL(18,2)) END AS unit_price,
    CASE WHEN regexp_full_match(trim(a_line_discount), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(a_line_discount) AS DECIMAL(18,2)) END AS line_discount,
    CASE WHEN regexp_full_match(trim(a_net_unit_price), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(a_net_unit_price) AS DECIMAL(18,2)) END AS net_unit_price,
    CASE WHEN regexp_full_match(trim(a_line_amount), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(a_line_amount) AS DECIMAL(18,2)) END AS line_amount,
    CASE WHEN regexp_full_match(trim(a_vat_rate), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(a_vat_rate) AS DECIMAL(18,2)) END AS vat_rate,
    CASE WHEN regexp_full_match(trim(a_vat_amount), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(a_vat_amount) AS DECIMAL(18,2)) END AS vat_amount,
    a_bar_code AS bar_code, a_depart_number AS depart_number, a_date_commit AS date_commit, a_insert_type AS insert_type,
    file_name, file_offset, position_index
  FROM sale_attrs),
loy_text AS (
  SELECT DISTINCT file_name, file_offset, trim(xml, ' ' || chr(9) || chr(10) || chr(13)) AS x FROM loyalty_export),
loy_discounts AS (
  SELECT file_name, file_offset, regexp_extract(x, '^<purchase[^>]*>', 0) AS head,
         unnest(tags) AS tag, unnest(range(1, len(tags) + 1)) AS discount_index
  FROM (SELECT *, regexp_extract_all(x, '<discount(\s[^>]*)?/>') AS tags FROM loy_text)),
loy_attrs AS (
  SELECT file_name, file_offset, CAST(discount_index AS INTEGER) AS discount_index,
         CASE WHEN regexp_matches(head, '\ssaletime\s*=') THEN regexp_extract(head, '\ssaletime\s*=\s*"([^"]*)"', 1) END AS a_oper_day,
         CASE WHEN regexp_matches(head, '\sshop\s*=') THEN regexp_extract(head, '\sshop\s*=\s*"([^"]*)"', 1) END AS a_shop,
         CASE WHEN regexp_matches(head, '\scash\s*=') THEN regexp_extract(head, '\scash\s*=\s*"([^"]*)"', 1) END AS a_till,
         CASE WHEN regexp_matches(head, '\sshift\s*=') THEN regexp_extract(head, '\sshift\s*=\s*"([^"]*)"', 1) END AS a_shift,
         CASE WHEN regexp_matches(head, '\snumber\s*=') THEN regexp_extract(head, '\snumber\s*=\s*"([^"]*)"', 1) END AS a_receipt_no,
         CASE WHEN regexp_matches(tag, '\spositionId\s*=') THEN regexp_extract(tag, '\spositionId\s*=\s*"([^"]*)"', 1) END AS a_line_no,
         CASE WHEN regexp_matches(tag, '\sgoodCode\s*=') THEN regexp_extract(tag, '\sgoodCode\s*=\s*"([^"]*)"', 1) END AS a_goods_code,
         CASE WHEN regexp_matches(tag, '\sAdvertActExternalCode\s*=') THEN regexp_extract(tag, '\sAdvertActExternalCode\s*=\s*"([^"]*)"', 1) END AS a_promo_code,
         CASE WHEN regexp_matches(tag, '\squantity\s*=') THEN regexp_extract(tag, '\squantity\s*=\s*"([^"]*)"', 1) END AS a_promo_qty,
         CASE WHEN regexp_matches(tag, '\sAdvertActGUID\s*=') THEN regexp_extract(tag, '\sAdvertActGUID\s*=\s*"([^"]*)"', 1) END AS a_advert_guid,
         CASE WHEN regexp_matches(tag, '\scard-number\s*=') THEN regexp_extract(tag, '\scard-number\s*=\s*"([^"]*)"', 1) END AS a_card_number,
         CASE WHEN regexp_matches(tag, '\sadvertType\s*=') THEN regexp_extract(tag, '\sadvertType\s*=\s*"([^"]*)"', 1) END AS a_advert_type,
         CASE WHEN regexp_matches(tag, '\sisDiscountPurchase\s*=') THEN regexp_extract(tag, '\sisDiscountPurchase\s*=\s*"([^"]*)"', 1) END AS a_is_discount_purchase,
         CASE WHEN regexp_matches(tag, '\sAdvertActDiscountType\s*=') THEN regexp_extract(tag, '\sAdvertActDiscountType\s*=\s*"([^"]*)"', 1) END AS a_discount_type
  FROM loy_discounts),
discount_lines AS (
  SELECT
    TRY_CAST(TRY_STRPTIME(substr(a_oper_day, 1, 10), '%Y-%m-%d') AS DATE) AS oper_day,
    CASE WHEN regexp_full_match(trim(a_shop), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(split_part(trim(a_shop), '.', 1) AS BIGINT) END AS shop,
    CASE WHEN regexp_full_match(trim(a_till), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(split_part(trim(a_till), '.', 1) AS BIGINT) END AS till,
    CASE WHEN regexp_full_match(trim(a_shift), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(split_part(trim(a_shift), '.', 1) AS BIGINT) END AS shift,
    CASE WHEN regexp_full_match(trim(a_receipt_no), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(split_part(trim(a_receipt_no), '.', 1) AS BIGINT) END AS receipt_no,
    CASE WHEN regexp_full_match(trim(a_line_no), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(split_part(trim(a_line_no), '.', 1) AS BIGINT) END AS line_no,
    CASE WHEN regexp_full_match(trim(a_goods_code), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(split_part(trim(a_goods_code), '.', 1) AS BIGINT) END AS goods_code,
    replace(replace(replace(replace(replace(a_promo_code, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS promo_code,
    CASE WHEN regexp_full_match(trim(a_promo_qty), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(a_promo_qty) AS DECIMAL(18,3)) END AS promo_qty,
    a_advert_guid AS advert_guid, a_card_number AS card_number, a_advert_type AS advert_type,
    a_is_discount_purchase AS is_discount_purchase, a_discount_type AS discount_type,
    file_name, file_offset, discount_index
  FROM loy_attrs)
