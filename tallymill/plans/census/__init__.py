"""Census tract analysis: land area and population by county and state."""
