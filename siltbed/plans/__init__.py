"""Jobs that keep stored tables up to date: configured dataflows, history loads, dimensions and exports."""
