SELECT spu_id, spu_name, sum(final_detail_amount) AS amount FROM wide_rows GROUP BY ALL
