FROM panels
