SELECT id, name, category2_id FROM categories
