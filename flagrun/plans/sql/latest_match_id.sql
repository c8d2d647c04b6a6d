SELECT * FROM latest_index_v
