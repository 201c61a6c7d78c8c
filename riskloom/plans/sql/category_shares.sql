SELECT sk_id_curr, feature, share FROM {all_category_shares} WHERE share > 0
