SELECT coalesce(url_decode(list_filter(pieces, lambda p: split_part(p, '=', 1) = 'ltype')[-1][7:]), '') AS en_type,
       coalesce(url_decode(list_filter(pieces, lambda p: split_part(p, '=', 1) = 'log')[-1][5:]), '') AS log_str,
       strftime(recv_time, '%Y%m%d') AS dt
FROM (SELECT recv_time, string_split(replace(form, '+', ' '), '&') AS pieces FROM player_lines WHERE decodes)
