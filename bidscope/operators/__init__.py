"""DataFrame-to-DataFrame operators: funnels, geography, media names, devices, dictionary store."""
