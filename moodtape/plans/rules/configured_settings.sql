-- The strategy settings of the study.
SELECT * FROM strategy_params
