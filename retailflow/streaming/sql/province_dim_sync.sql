SELECT id, name, region_id, area_code FROM provinces
