"""Table operators the reports are composed of: dimension joins, per-group winners, running sums and reshaping."""
