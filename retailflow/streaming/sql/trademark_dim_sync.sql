SELECT id, name AS tm_name FROM trademarks
