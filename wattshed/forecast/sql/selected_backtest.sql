-- uses: baseline_backtest, baseline_selection
select baseline_backtest.* from baseline_backtest join baseline_selection using (station_id, split, model)
where selected
