SELECT id, user_level, birthday, gender, age_group, gender_name FROM current_users
