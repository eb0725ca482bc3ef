SELECT seq, nullif(upper(trim(ticker, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))), '') AS ticker, coalesce(model_version, 'v0.1.0') AS model_version,
  MAP {'bull': 0.61::DOUBLE, 'bear': 0.19::DOUBLE, 'sideways': 0.20::DOUBLE} AS regime_probabilities, 0.61::DOUBLE AS confidence, 'moderate' AS risk_signal,
  ['return_5d', 'volatility_20d', 'momentum_14d'] AS top_features
FROM api_requests WHERE path = '/predict' AND nullif(upper(trim(ticker, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))), '') IS NOT NULL
