SELECT map_id, colour, x, y FROM flag_tiles_v
