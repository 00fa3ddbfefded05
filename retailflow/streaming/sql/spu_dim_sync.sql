SELECT id, spu_name FROM current_spus
