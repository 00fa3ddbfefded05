SELECT line_id, array_to_string(
    list_transform(
        doc ->> ['$.uid', '$.did', '$.ip', '$.os', '$.model', '$.chl', '$.ver', '$.ts', '$.value.cid', '$.value.cpid',
                 '$.value.cosid', '$.value.optype', '$.value.stapos', '$.value.endpos', '$.value.wsize'],
        lambda text: coalesce(regexp_replace(text, '[\t\r\n]', ' ', 'g'), 'null')),
    chr(9)) AS record
FROM (
    SELECT line_id, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc
    FROM (
        SELECT line_id,
               regexp_extract(url_decode(replace(regexp_replace(form, '(%[0-9A-Fa-f]{2})|%', '\1', 'g'), '+', ' ')),
                   '(?s)\{.*') AS payload
        FROM player_lines
    )
)
WHERE doc IS NOT NULL
