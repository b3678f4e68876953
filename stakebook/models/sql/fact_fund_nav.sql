SELECT * FROM nav_change_points_of(stage_fund_events)
