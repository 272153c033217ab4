SELECT rank, sex AS x, events AS y FROM logged_sexes
