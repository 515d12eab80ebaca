SELECT nullif(COLUMNS(*), '') AS "\0" FROM map_listings
