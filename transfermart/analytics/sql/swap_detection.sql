SELECT * FROM swap_trades
