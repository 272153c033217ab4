SELECT rank, sex, events FROM logged_sexes
