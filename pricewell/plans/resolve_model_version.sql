SELECT seq, 'baseline-regime-classifier' AS model_name, coalesce(model_version, 'v0.1.0') AS model_version FROM api_requests WHERE path = '/predict'
