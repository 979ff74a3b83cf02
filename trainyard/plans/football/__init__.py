"""Football match geolocation and team travel maps."""
