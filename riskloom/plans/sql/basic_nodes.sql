-- The short saved models that read the applications as stored.
SELECT * FROM model_nodes WHERE model_set = 'basic'
