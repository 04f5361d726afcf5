SELECT * FROM ${forecast_steps}
