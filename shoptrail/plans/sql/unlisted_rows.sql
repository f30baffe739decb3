-- Valid rows of users who are not on the exclusion list.
SELECT * FROM valid_rows ANTI JOIN excluded_users USING (user_id)
