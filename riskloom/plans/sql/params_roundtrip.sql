SELECT
    param_set, n_estimators, max_depth, num_leaves, nthread, learning_rate, colsample_bytree,
    subsample, min_child_weight, min_split_gain, reg_alpha, reg_lambda
FROM model_params
